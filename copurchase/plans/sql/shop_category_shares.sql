select category, count(*) as n_rows, count(*) / sum(count(*)) over () as share
from shop_lines where category is not null group by category
