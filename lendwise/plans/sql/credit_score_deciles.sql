SELECT Customer_ID, Name, Credit_Score,
       CAST(NTILE(10) OVER (ORDER BY Credit_Score DESC NULLS LAST, Customer_ID ASC, Name ASC) AS INTEGER) AS Credit_Score_Decile
FROM borrowers
