select count(*) as n_rows, count(distinct transaction_id) as n_transactions,
       count(distinct product) as n_products, count(distinct category) as n_categories
from shop_lines
