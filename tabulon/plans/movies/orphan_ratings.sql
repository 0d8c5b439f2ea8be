SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(received_on) AS first_received, max(received_on) AS last_received
FROM ratings ANTI JOIN movies USING (movie_id)
GROUP BY movie_id
