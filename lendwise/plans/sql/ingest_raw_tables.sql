SELECT 'borrowers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT Customer_ID) AS BIGINT) AS distinct_keys FROM borrowers
UNION ALL
SELECT 'branches', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT Branch_ID) AS BIGINT) FROM branches
UNION ALL
SELECT 'loans', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT Loan_ID) AS BIGINT) FROM loans
UNION ALL
SELECT 'payments', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT Payment_ID) AS BIGINT) FROM payments
UNION ALL
SELECT 'loan_updates', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT Loan_ID) AS BIGINT) FROM loan_updates
