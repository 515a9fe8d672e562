with lines as (
  select cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines)
select tid as transaction_id, list_sort(list(item)) as items, cast(count(*) as integer) as n_items
from lines group by tid
