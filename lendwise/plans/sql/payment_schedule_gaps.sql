WITH m AS (
    SELECT Loan_ID, date_trunc('month', Payment_Date) AS month
    FROM payments
    WHERE Loan_ID IS NOT NULL AND Payment_Date IS NOT NULL
), g AS (
    SELECT Loan_ID, MIN(month) AS first, MAX(month) AS last, COUNT(DISTINCT month) AS paid
    FROM m GROUP BY Loan_ID
)
SELECT Loan_ID,
       strftime(first, '%Y-%m') AS First_Month,
       strftime(last, '%Y-%m') AS Last_Month,
       CAST(date_diff('month', first, last) + 1 AS BIGINT) AS Months_Spanned,
       CAST(paid AS BIGINT) AS Paid_Months,
       CAST(date_diff('month', first, last) + 1 - paid AS BIGINT) AS Missing_Months
FROM g
