WITH ranks AS (
    SELECT category, row_number() OVER (ORDER BY sum(price) DESC, category)::INT AS category_rank
    FROM sales WHERE in_period AND category IS NOT NULL GROUP BY category
)
SELECT category, year_month, category_rank, sum(price)::DECIMAL(18,2) AS revenue
FROM sales JOIN ranks USING (category) WHERE in_period AND category_rank <= 5 GROUP BY ALL
