WITH c AS (
    SELECT strftime(Payment_Date, '%Y-%m') AS Payment_Month, Payment_Status,
           COUNT(*) AS Payments, CAST(SUM(Payment_Amount) AS DOUBLE) AS Amount
    FROM payments
    GROUP BY 1, 2
)
SELECT Payment_Month, Payment_Status, CAST(Payments AS BIGINT) AS Payments, Amount,
       ((20000 * CAST(Payments AS HUGEINT) + SUM(Payments) OVER (PARTITION BY Payment_Month))
         // (2 * CAST(SUM(Payments) OVER (PARTITION BY Payment_Month) AS HUGEINT))) / 100.0 AS Share
FROM c
