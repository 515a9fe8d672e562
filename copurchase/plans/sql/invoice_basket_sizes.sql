with inc as (
  select distinct cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines)
select tid as transaction_id, count(*) as n_items from inc group by tid
