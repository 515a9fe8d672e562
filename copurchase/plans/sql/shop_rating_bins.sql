with vals as (select rating as x from shop_lines where rating is not null),
bounds as (select min(x) as lo, max(x) as hi from vals),
binned as (
  select case when b.hi = b.lo then 1
         else cast(least(10, floor((v.x - b.lo) / ((b.hi - b.lo) / 10.0)) + 1) as integer) end as bin,
         b.lo, b.hi
  from vals v, bounds b)
select bin,
  case when hi = lo then cast(lo as double) else lo + (bin - 1) * ((hi - lo) / 10.0) end as lower,
  case when hi = lo then cast(hi as double) else lo + bin * ((hi - lo) / 10.0) end as upper,
  count(*) as n_rows
from binned group by bin, lo, hi
