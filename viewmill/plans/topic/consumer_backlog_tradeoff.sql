WITH seconds AS (
    SELECT floor(epoch(msg_timestamp))::BIGINT AS second_no, count(*) AS arrivals FROM view_messages GROUP BY 1
),
totals AS (SELECT *, sum(arrivals) OVER (ORDER BY second_no) AS so_far FROM seconds),
capacities AS (
    SELECT capacity_percent,
           (SELECT ceil(sum(arrivals) * capacity_percent / (100 * (max(second_no) - min(second_no) + 1)))
            FROM seconds)::BIGINT AS records_per_second
    FROM unnest([100, 110, 125, 150, 200]) AS candidates(capacity_percent)
),
-- The backlog after a second is the greatest excess of arrivals over any stretch that ends with it.
backlogs AS (
    SELECT capacity_percent, records_per_second, last.second_no,
           max(last.so_far - first.so_far + first.arrivals
               - records_per_second * (last.second_no - first.second_no + 1)) AS backlog
    FROM capacities, totals AS first JOIN totals AS last ON first.second_no <= last.second_no
    GROUP BY ALL
)
SELECT capacity_percent, records_per_second, greatest(max(backlog), 0)::BIGINT AS peak_backlog,
       make_timestamp(1000000 * first(second_no ORDER BY backlog DESC, second_no) FILTER (backlog > 0)) AS peak_at,
       ceil(peak_backlog / records_per_second)::BIGINT AS longest_wait_seconds
FROM backlogs GROUP BY capacity_percent, records_per_second
