select category, avg(rating) as mean_rating, count(*) as n_rated
from shop_lines where category is not null and rating is not null group by category
