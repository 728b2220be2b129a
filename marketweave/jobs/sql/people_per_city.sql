SELECT city, count(*) AS cnt FROM people GROUP BY city
