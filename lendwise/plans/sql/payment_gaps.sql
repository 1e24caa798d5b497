SELECT Loan_ID, Payment_Date,
       LAG(Payment_Date) OVER (PARTITION BY Loan_ID ORDER BY Payment_Date) AS Previous_Payment_Date,
       CAST(date_diff('day', LAG(Payment_Date) OVER (PARTITION BY Loan_ID ORDER BY Payment_Date), Payment_Date) AS INTEGER) AS Days_Between_Payments
FROM payments
