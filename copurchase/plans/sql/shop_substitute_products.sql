with inc as (select distinct transaction_id, product as item from shop_lines where product is not null),
total as (select count(distinct transaction_id) as n from inc),
reach as (select item, count(*) as freq from inc group by item having count(*) * 1000 >= (select n from total)),
pairs as (
  select a.item as x, b.item as y, count(*) as freq
  from (select * from inc semi join reach using (item)) a
  join (select * from inc semi join reach using (item)) b on a.transaction_id = b.transaction_id and a.item <> b.item
  group by all),
companions as (
  select x, y from pairs p join reach a on a.item = x join reach b on b.item = y, total where p.freq * n > a.freq * b.freq),
sizes as (select x, count(*) as size from companions group by x),
kinds as (select distinct product as item, sub_category as kind from shop_lines where product is not null and sub_category is not null),
alike as (select distinct a.item as x, b.item as y from kinds a join kinds b on a.kind = b.kind and a.item <> b.item),
common as (
  select a.x, b.x as y, count(*) as n_common from companions a join companions b on a.y = b.y and a.x <> b.x
  semi join alike on alike.x = a.x and alike.y = b.x
  anti join companions c on c.x = a.x and c.y = b.x
  group by all),
ranked as (
  select c.x as item, c.y as substitute, n_common, n_common / (a.size + b.size - n_common) as similarity
  from common c join sizes a on a.x = c.x join sizes b on b.x = c.y)
select item, cast(row_number() over (partition by item order by similarity desc, substitute) as integer) as rank,
  substitute, similarity, n_common
from ranked qualify rank <= 10
