with inc as (
  select distinct cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines),
rows_ as (select distinct tid from inc order by tid limit 20),
cols as (select distinct item from inc order by item limit 20)
select r.tid as transaction_id, c.item,
       exists (select 1 from inc i where i.tid = r.tid and i.item = c.item) as present
from rows_ r, cols c
