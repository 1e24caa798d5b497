WITH j AS (
    SELECT l.Loan_ID, c.State, l.Loan_Amount
    FROM loans l
    JOIN borrowers c ON l.Customer_ID = c.Customer_ID
    WHERE l.Approval_Status = 'Approved' AND c.State IS NOT NULL
), s AS (
    SELECT State, SUM(Loan_Amount) AS total, COUNT(Loan_Amount) AS n FROM j GROUP BY State
)
SELECT j.Loan_ID, j.State, j.Loan_Amount
FROM j JOIN s ON j.State = s.State
WHERE j.Loan_Amount * s.n > s.total
