with recursive quarters as (
  select transaction_id, cast(date_trunc('quarter', min(date_time)) as date) as quarter from invoice_lines group by transaction_id),
periods as (select quarter, row_number() over (order by quarter) as period from (select distinct quarter from quarters)),
inc as (
  select distinct quarter, cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines join quarters using (transaction_id)),
nb as (select quarter, count(distinct tid) as n, greatest(3, cast(ceil(cast(0.02 as decimal(18, 6)) * count(distinct tid)) as bigint)) as m
  from inc group by quarter),
singles as (select quarter, item from inc group by quarter, item having count(*) >= (select m from nb where nb.quarter = inc.quarter)),
incf as (select * from inc semi join singles using (quarter, item)),
occ(quarter, tid, items, last) as (
  select quarter, tid, [item], item from incf
  union all
  select quarter, tid, items, last from (
    select o.quarter, o.tid, list_append(o.items, i.item) as items, i.item as last,
           count(*) over (partition by o.quarter, list_append(o.items, i.item)) as c
    from occ o join incf i on o.tid = i.tid and i.item > o.last) x
  join nb using (quarter) where c >= m),
itemsets as (select quarter, items, count(*) as freq from occ group by quarter, items),
parts as (
  select s.quarter, s.freq as fs, n,
    list_filter(s.items, lambda x, i: ((r.mask >> (i - 1)) & 1) = 1) as antecedents,
    list_filter(s.items, lambda x, i: ((r.mask >> (i - 1)) & 1) = 0) as consequents
  from itemsets s join nb using (quarter),
       lateral (select unnest(range(1, (1 << len(s.items)) - 1)) as mask) r
  where len(s.items) >= 2),
rules as (
  select period, p.antecedents, p.consequents, cast(p.fs as double) / a.freq as confidence,
    (cast(p.fs as double) * p.n) / (cast(a.freq as double) * c.freq) as lift
  from parts p
  join itemsets a on a.quarter = p.quarter and a.items = p.antecedents
  join itemsets c on c.quarter = p.quarter and c.items = p.consequents
  join periods on periods.quarter = p.quarter
  where cast(p.fs as double) / a.freq >= 0.3 and (cast(p.fs as double) * p.n) / (cast(a.freq as double) * c.freq) >= 1.0),
earlier as (select period + 1 as period, antecedents, consequents, confidence, lift from rules)
select quarter, antecedents, consequents,
  case when b.lift is null then 'new' when a.lift is null then 'lost' else 'kept' end as change,
  b.confidence as confidence_before, b.lift as lift_before, a.confidence as confidence_after, a.lift as lift_after
from rules a full join earlier b using (period, antecedents, consequents) join periods using (period)
where period > 1
