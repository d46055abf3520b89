WITH RECURSIVE queue AS MATERIALIZED (
    SELECT split_group, count(*) AS listings, row_number() OVER (ORDER BY listings DESC, split_group) AS turn
    FROM balanced_group_split WHERE data_split <> 'test' GROUP BY split_group
), dealt AS (
    SELECT turn, split_group, listings, 1 AS fold, listings AS surplus FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.turn, q.split_group, q.listings, if(surplus <= 0, 1, 2), surplus + if(surplus <= 0, 1, -1) * q.listings
    FROM dealt JOIN queue q ON q.turn = dealt.turn + 1
)
SELECT split_group, listings, fold FROM dealt
