select category, sub_category, false as is_subtotal, count(*) as n_rows
from shop_lines where category is not null and sub_category is not null group by category, sub_category
union all
select category, null, true, count(*)
from shop_lines where category is not null and sub_category is not null group by category
