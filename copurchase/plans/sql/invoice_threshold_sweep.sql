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
grid as (
  select s.min_support, s.exact, c.min_confidence, l.min_lift
  from (values (0.01::double, 0.01::decimal(18, 6)), (0.02, 0.02), (0.05, 0.05)) s(min_support, exact),
       (values (0.1::double), (0.3), (0.5)) c(min_confidence), (values (1.0::double), (2.0), (5.0)) l(min_lift)),
kept as (
  select g.*, r.* from grid g join all_rules r
    on r.freq_rule >= g.exact * r.n_baskets and r.confidence >= g.min_confidence and r.lift >= g.min_lift),
counted as (
  select min_support, min_confidence, min_lift, count(*) as n_rules, avg(confidence) as mean_confidence, avg(lift) as mean_lift
  from kept group by all),
products as (
  select min_support, min_confidence, min_lift, count(distinct item) as n_products
  from (select min_support, min_confidence, min_lift, unnest(antecedents || consequents) as item from kept) group by all)
select g.min_support, g.min_confidence, g.min_lift,
  (select count(*) from itemsets i where i.freq >= g.exact * i.n_baskets) as n_itemsets,
  coalesce(n_rules, 0) as n_rules, coalesce(n_products, 0) as n_products, mean_confidence, mean_lift
from grid g left join counted using (min_support, min_confidence, min_lift)
left join products using (min_support, min_confidence, min_lift)
