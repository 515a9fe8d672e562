with recursive dated as (
  select cast(transaction_id as varchar) as tid, min(date_time) >= timestamp '2024-10-01' as later
  from invoice_lines group by all),
lines as (
  select distinct cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines),
inc as (select tid, item from lines join dated using (tid) where not later),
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
parts as (
  select s.items as s_items, s.freq as fs, s.n_baskets as n, r.mask,
    list_filter(s.items, lambda x, i: ((r.mask >> (i - 1)) & 1) = 1) as antecedents,
    list_filter(s.items, lambda x, i: ((r.mask >> (i - 1)) & 1) = 0) as consequents
  from itemsets s,
       lateral (select unnest(range(1, (1 << len(s.items)) - 1)) as mask) r
  where len(s.items) >= 2),
all_rules as (
  select p.antecedents, p.consequents,
    cast(p.fs as double) / p.n as support,
    cast(p.fs as double) / a.freq as confidence,
    (cast(p.fs as double) * p.n) / (cast(a.freq as double) * c.freq) as lift,
    p.fs as freq_rule, a.freq as freq_antecedents, c.freq as freq_consequents, p.n as n_baskets
  from parts p
  join itemsets a on a.items = p.antecedents
  join itemsets c on c.items = p.consequents),
rules as (
  select * from all_rules where confidence >= 0.3 and lift >= 1.0),
later as (select tid, list(item) as items from lines join dated using (tid) where later group by tid having count(*) > 1),
cases as (
  select tid, out, list_filter(items, lambda x: x != out) as cart
  from (select tid, items, unnest(items) as out from later)),
measures as (select unnest(['lift', 'confidence', 'support']) as ranked_by),
matches as (
  select m.ranked_by, c.tid, c.out, list_contains(r.consequents, c.out) as found,
    row_number() over (partition by m.ranked_by, c.tid, c.out order by
      case m.ranked_by when 'lift' then r.lift when 'confidence' then r.confidence else r.support end desc,
      r.antecedents, r.consequents) as match_rank
  from cases c join rules r on list_has_all(c.cart, r.antecedents) and not list_has_all(c.cart, r.consequents)
  cross join measures m),
answered as (
  select ranked_by, tid, out, bool_or(found and match_rank <= 5) as hit from matches group by all),
total as (select count(*) as n_cases from cases)
select m.ranked_by, any_value(n_cases) as n_cases, count(a.tid) as n_answered, count(*) filter (a.hit) as n_hits,
  case when any_value(n_cases) > 0 then count(*) filter (a.hit) / any_value(n_cases)::double end as hit_rate
from measures m cross join total left join answered a on a.ranked_by = m.ranked_by
group by m.ranked_by
