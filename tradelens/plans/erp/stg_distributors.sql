-- Distributors with the credit limit as a double.
SELECT distributor_id, distributor_name, region, province, city, CAST(credit_limit AS DOUBLE) AS credit_limit,
       contract_start, contract_end, is_active FROM distributors
