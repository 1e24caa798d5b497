WITH m AS (
    SELECT strftime(Application_Date, '%Y-%m') AS Loan_Month, SUM(Loan_Amount) AS disbursal
    FROM loans
    WHERE Approval_Status = 'Approved'
    GROUP BY 1
), w AS (
    SELECT Loan_Month, disbursal,
           SUM(disbursal) OVER (ORDER BY Loan_Month ASC NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
           COUNT(disbursal) OVER (ORDER BY Loan_Month ASC NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
    FROM m
)
SELECT Loan_Month, CAST(disbursal AS DOUBLE) AS Monthly_Disbursal,
       CASE WHEN n = 0 THEN NULL
            ELSE ((200 * CAST(s * 100 AS HUGEINT) + 100 * CAST(n AS HUGEINT)) // (200 * CAST(n AS HUGEINT))) / 100.0
       END AS Rolling_3_Month_Avg
FROM w
