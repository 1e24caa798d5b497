SELECT CAST(year(Application_Date) AS INTEGER) AS Vintage_Year, Loan_Type,
       CAST(COUNT(*) AS BIGINT) AS Approved_Loans,
       CAST(SUM(CASE WHEN Default_Status = 'Default' THEN 1 ELSE 0 END) AS BIGINT) AS Defaulted_Loans,
       ((20000 * CAST(SUM(CASE WHEN Default_Status = 'Default' THEN 1 ELSE 0 END) AS HUGEINT) + COUNT(*))
         // (2 * CAST(COUNT(*) AS HUGEINT))) / 100.0 AS Default_Rate
FROM loans
WHERE Approval_Status = 'Approved'
GROUP BY 1, 2
