with recursive inc as (
  select distinct cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines),
nb as (select count(distinct tid) as n from inc),
mc as (select greatest(1, cast(ceil(cast(0.01 as decimal(18, 6)) * n) as bigint)) as m from nb),
f1 as (select item from inc group by item having count(*) >= (select m from mc)),
incf as (select * from inc semi join f1 using (item)),
occ(tid, items, last) as (
  select tid, [item], item from incf
  union all
  select tid, items, last from (
    select o.tid, list_append(o.items, i.item) as items, i.item as last,
           count(*) over (partition by list_append(o.items, i.item)) as c
    from occ o join incf i on o.tid = i.tid and i.item > o.last) x
  where c >= (select m from mc)),
itemsets as (
  select items, count(*) as freq, (select n from nb) as n_baskets,
         cast(count(*) as double) / (select n from nb) as support,
         cast(len(items) as integer) as itemset_length
  from occ group by items),
worths as (
  select cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item,
    sum(coalesce(quantity * sale_price, 0)) as worth
  from invoice_lines group by 1, 2),
holders as (select items, tid from occ where len(items) >= 2),
revenues as (
  select h.items, count(distinct h.tid) as n_baskets, sum(w.worth) as revenue
  from (select items, tid, unnest(items) as item from holders) h join worths w using (tid, item) group by h.items)
select r.items, n_baskets, revenue, revenue / nullif((select sum(worth) from worths), 0) as revenue_share
from revenues r semi join itemsets using (items)
