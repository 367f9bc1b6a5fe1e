-- Catalogue with the genre list split from its pipe-separated field, empty tokens dropped.
SELECT item_id, title, list_filter(string_split(genres, '|'), lambda x: x <> '') AS genre_list FROM movies
