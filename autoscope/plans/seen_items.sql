-- Every user's rated item ids, repeats kept, ascending.
SELECT user_id, list_sort(list(item_id)) AS items FROM ratings GROUP BY user_id
