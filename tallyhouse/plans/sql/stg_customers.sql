SELECT * REPLACE (
    trim(customer_city, ' ') AS customer_city, upper(trim(customer_state, ' ')) AS customer_state
)
FROM raw_customers
