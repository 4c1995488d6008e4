SELECT film_id, genre_id, genre_name FROM film_genres
