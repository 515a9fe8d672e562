with inc as (
  select distinct cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines),
sizes as (select tid, count(*) as x from inc group by tid),
bounds as (select min(x) as lo, max(x) as hi from sizes),
binned as (
  select case when b.hi = b.lo then 1
         else cast(least(20, floor((v.x - b.lo) / ((b.hi - b.lo) / 20.0)) + 1) as integer) end as bin,
         b.lo, b.hi
  from sizes v, bounds b)
select bin,
  case when hi = lo then cast(lo as double) else lo + (bin - 1) * ((hi - lo) / 20.0) end as lower,
  case when hi = lo then cast(hi as double) else lo + bin * ((hi - lo) / 20.0) end as upper,
  count(*) as n_baskets
from binned group by bin, lo, hi
