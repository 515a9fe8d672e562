select cast(row_number() over (order by count(*) desc, brand) as integer) as rank, brand, count(*) as n_rows
from shop_lines where brand is not null group by brand order by count(*) desc, brand limit 10
