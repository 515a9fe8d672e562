select category, avg(sale_price) as mean_price, min(sale_price) as min_price, max(sale_price) as max_price,
       max(sale_price) - avg(sale_price) as above_mean, avg(sale_price) - min(sale_price) as below_mean
from shop_lines where category is not null and sale_price is not null group by category
