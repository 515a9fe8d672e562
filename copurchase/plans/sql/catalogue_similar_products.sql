with shop_inc as (
  select distinct cast(transaction_id as varchar) as tid, product as item
  from shop_lines where product is not null),
cooc as (
  select a.item, b.item as other, count(*) as co_count
  from shop_inc a join shop_inc b on a.tid = b.tid and a.item <> b.item
  group by a.item, b.item)
select item, cast(row_number() over (partition by item order by co_count desc, other) as integer) as rank, other, co_count
from cooc where item in (select product_name from product_catalog) qualify rank <= 10
