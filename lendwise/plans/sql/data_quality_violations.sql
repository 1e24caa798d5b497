SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'Customer_ID' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE Customer_ID IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'Name' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE Name IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'Age' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE Age IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'Gender' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE Gender IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'Marital_Status' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE Marital_Status IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'Education' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE Education IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'Occupation' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE Occupation IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'Annual_Income' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE Annual_Income IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'Credit_Score' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE Credit_Score IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'City' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE City IS NULL
UNION ALL
SELECT 'borrowers' AS table_name, 'not_null' AS rule, 'State' AS column_name, CAST(Customer_ID AS BIGINT) AS key FROM borrowers WHERE State IS NULL
UNION ALL
SELECT 'borrowers', 'range', 'Age', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE Age IS NOT NULL AND (Age < 18 OR Age > 75)
UNION ALL
SELECT 'borrowers', 'range', 'Credit_Score', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE Credit_Score IS NOT NULL AND (Credit_Score < 300 OR Credit_Score > 900)
UNION ALL
SELECT 'borrowers', 'range', 'Annual_Income', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE Annual_Income IS NOT NULL AND (Annual_Income < 0)
UNION ALL
SELECT 'borrowers', 'length', 'Name', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE length(Name) > 100
UNION ALL
SELECT 'borrowers', 'length', 'Gender', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE length(Gender) > 20
UNION ALL
SELECT 'borrowers', 'length', 'Marital_Status', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE length(Marital_Status) > 20
UNION ALL
SELECT 'borrowers', 'length', 'Education', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE length(Education) > 50
UNION ALL
SELECT 'borrowers', 'length', 'Occupation', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE length(Occupation) > 50
UNION ALL
SELECT 'borrowers', 'length', 'City', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE length(City) > 80
UNION ALL
SELECT 'borrowers', 'length', 'State', CAST(Customer_ID AS BIGINT) FROM borrowers WHERE length(State) > 80
UNION ALL
SELECT 'borrowers', 'primary_key', 'Customer_ID', CAST(Customer_ID AS BIGINT) FROM borrowers GROUP BY Customer_ID HAVING COUNT(*) > 1
UNION ALL
SELECT 'branches' AS table_name, 'not_null' AS rule, 'Branch_ID' AS column_name, CAST(Branch_ID AS BIGINT) AS key FROM branches WHERE Branch_ID IS NULL
UNION ALL
SELECT 'branches' AS table_name, 'not_null' AS rule, 'Branch_Name' AS column_name, CAST(Branch_ID AS BIGINT) AS key FROM branches WHERE Branch_Name IS NULL
UNION ALL
SELECT 'branches' AS table_name, 'not_null' AS rule, 'City' AS column_name, CAST(Branch_ID AS BIGINT) AS key FROM branches WHERE City IS NULL
UNION ALL
SELECT 'branches' AS table_name, 'not_null' AS rule, 'State' AS column_name, CAST(Branch_ID AS BIGINT) AS key FROM branches WHERE State IS NULL
UNION ALL
SELECT 'branches', 'length', 'Branch_Name', CAST(Branch_ID AS BIGINT) FROM branches WHERE length(Branch_Name) > 120
UNION ALL
SELECT 'branches', 'length', 'City', CAST(Branch_ID AS BIGINT) FROM branches WHERE length(City) > 80
UNION ALL
SELECT 'branches', 'length', 'State', CAST(Branch_ID AS BIGINT) FROM branches WHERE length(State) > 80
UNION ALL
SELECT 'branches', 'primary_key', 'Branch_ID', CAST(Branch_ID AS BIGINT) FROM branches GROUP BY Branch_ID HAVING COUNT(*) > 1
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Loan_ID' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Loan_ID IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Customer_ID' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Customer_ID IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Branch_ID' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Branch_ID IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Loan_Amount' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Loan_Amount IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Loan_Term' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Loan_Term IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Interest_Rate' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Interest_Rate IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Loan_Type' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Loan_Type IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Application_Date' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Application_Date IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Approval_Status' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Approval_Status IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'not_null' AS rule, 'Default_Status' AS column_name, CAST(Loan_ID AS BIGINT) AS key FROM loans WHERE Default_Status IS NULL
UNION ALL
SELECT 'loans', 'range', 'Loan_Term', CAST(Loan_ID AS BIGINT) FROM loans WHERE Loan_Term IS NOT NULL AND (Loan_Term < 6 OR Loan_Term > 360)
UNION ALL
SELECT 'loans', 'range', 'Interest_Rate', CAST(Loan_ID AS BIGINT) FROM loans WHERE Interest_Rate IS NOT NULL AND (Interest_Rate < 0 OR Interest_Rate > 40)
UNION ALL
SELECT 'loans', 'range', 'Loan_Amount', CAST(Loan_ID AS BIGINT) FROM loans WHERE Loan_Amount IS NOT NULL AND Loan_Amount <= 0
UNION ALL
SELECT 'loans', 'domain', 'Approval_Status', CAST(Loan_ID AS BIGINT) FROM loans WHERE Approval_Status IS NOT NULL AND Approval_Status NOT IN ('Approved', 'Rejected', 'Pending')
UNION ALL
SELECT 'loans', 'domain', 'Default_Status', CAST(Loan_ID AS BIGINT) FROM loans WHERE Default_Status IS NOT NULL AND Default_Status NOT IN ('No Default', 'Default', 'Not Applicable')
UNION ALL
SELECT 'loans', 'length', 'Loan_Type', CAST(Loan_ID AS BIGINT) FROM loans WHERE length(Loan_Type) > 30
UNION ALL
SELECT 'loans', 'primary_key', 'Loan_ID', CAST(Loan_ID AS BIGINT) FROM loans GROUP BY Loan_ID HAVING COUNT(*) > 1
UNION ALL
SELECT 'payments' AS table_name, 'not_null' AS rule, 'Payment_ID' AS column_name, CAST(Payment_ID AS BIGINT) AS key FROM payments WHERE Payment_ID IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'not_null' AS rule, 'Loan_ID' AS column_name, CAST(Payment_ID AS BIGINT) AS key FROM payments WHERE Loan_ID IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'not_null' AS rule, 'Payment_Date' AS column_name, CAST(Payment_ID AS BIGINT) AS key FROM payments WHERE Payment_Date IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'not_null' AS rule, 'Payment_Amount' AS column_name, CAST(Payment_ID AS BIGINT) AS key FROM payments WHERE Payment_Amount IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'not_null' AS rule, 'Payment_Status' AS column_name, CAST(Payment_ID AS BIGINT) AS key FROM payments WHERE Payment_Status IS NULL
UNION ALL
SELECT 'payments', 'range', 'Payment_Amount', CAST(Payment_ID AS BIGINT) FROM payments WHERE Payment_Amount IS NOT NULL AND (Payment_Amount < 0)
UNION ALL
SELECT 'payments', 'domain', 'Payment_Status', CAST(Payment_ID AS BIGINT) FROM payments WHERE Payment_Status IS NOT NULL AND Payment_Status NOT IN ('Paid', 'Late', 'Missed', 'Partial')
UNION ALL
SELECT 'payments', 'primary_key', 'Payment_ID', CAST(Payment_ID AS BIGINT) FROM payments GROUP BY Payment_ID HAVING COUNT(*) > 1
UNION ALL
SELECT 'loans', 'foreign_key', 'Customer_ID', CAST(c.Loan_ID AS BIGINT) FROM loans c WHERE c.Customer_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM borrowers p WHERE p.Customer_ID = c.Customer_ID)
UNION ALL
SELECT 'loans', 'foreign_key', 'Branch_ID', CAST(c.Loan_ID AS BIGINT) FROM loans c WHERE c.Branch_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches p WHERE p.Branch_ID = c.Branch_ID)
UNION ALL
SELECT 'payments', 'foreign_key', 'Loan_ID', CAST(c.Payment_ID AS BIGINT) FROM payments c WHERE c.Loan_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loans p WHERE p.Loan_ID = c.Loan_ID)
