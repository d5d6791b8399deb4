-- Balances of each account and month over the documents that balance.
WITH p AS (SELECT *, coalesce(lower(trim(posting_type)), '') AS side
           FROM (SELECT * FROM gl_postings QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC) = 1) c),
d AS (SELECT document_number FROM p WHERE document_number IS NOT NULL GROUP BY 1
      HAVING bool_and(side IN ('debit', 'credit')) AND sum(CASE side WHEN 'debit' THEN amount ELSE -amount END) = 0),
t AS (SELECT gl_account, date_trunc('month', posting_date)::DATE AS month, coalesce(sum(amount) FILTER (side = 'debit'), 0) AS debit_total,
             coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_total
      FROM p JOIN d USING (document_number) GROUP BY ALL),
m AS (SELECT gl_account, unnest(generate_series(first, (SELECT max(month) FROM t), INTERVAL 1 MONTH))::DATE AS month
      FROM (SELECT gl_account, min(month) AS first FROM t GROUP BY 1) a)
SELECT gl_account, month,
       coalesce(sum(debit_total - credit_total) OVER (PARTITION BY gl_account ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening_balance,
       coalesce(debit_total, 0) AS debit_total, coalesce(credit_total, 0) AS credit_total,
       coalesce(sum(debit_total - credit_total) OVER (PARTITION BY gl_account ORDER BY month), 0) AS closing_balance
FROM m LEFT JOIN t USING (gl_account, month)
