SELECT c.Customer_ID, c.Name, c.State
FROM borrowers c
WHERE NOT EXISTS (
    SELECT 1 FROM loans l WHERE l.Customer_ID = c.Customer_ID AND l.Approval_Status = 'Approved'
)
