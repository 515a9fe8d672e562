select sub_category, count(*) as n_rows from shop_lines where sub_category is not null group by sub_category
