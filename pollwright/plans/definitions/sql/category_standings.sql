-- The rank that each number of plays has in its category. The window sees only distinct numbers,
-- and a category with P plays in all has at most about sqrt(2P) of those, however many albums.
SELECT category, plays,
       sum(plays * count(*)) OVER (PARTITION BY category) AS category_plays,
       sum(count(*)) OVER (PARTITION BY category ORDER BY plays DESC) - count(*) + 1
           AS category_rank
FROM album_plays
GROUP BY category, plays
