SELECT isn AS source_isn, fine_no, amount, payments, paid, outstanding AS difference,
       amount::DECIMAL(18, 2) * 100 = paid OR known_paid * 100 = amount AS hundredfold
FROM balances
WHERE known_paid <> amount
