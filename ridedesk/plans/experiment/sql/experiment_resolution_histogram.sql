WITH times AS (
    SELECT experiment_group, epoch_us(resolved_at) - epoch_us(opened_at) AS micros
    FROM experiment_assignments JOIN support_tickets USING (ticket_id)
    WHERE experiment_group IN ('Control', 'Treatment') AND resolved_at >= opened_at
),
ranges AS (
    SELECT
        experiment_group,
        if(min(micros) = max(micros), 30000000, 0) AS padding,
        min(micros) - padding AS low,
        max(micros) + padding AS high
    FROM times
    GROUP BY experiment_group
),
-- Edges are in fortieths of a microsecond, which makes them whole numbers.
bins AS (
    SELECT
        experiment_group,
        bin_no,
        40 * low + (high - low) * (bin_no - 1) AS lower_edge,
        40 * low + (high - low) * bin_no AS upper_edge
    FROM (SELECT *, unnest(range(1, 41))::INT AS bin_no FROM ranges)
)
SELECT
    experiment_group,
    bin_no,
    lower_edge / 24e8 AS bin_from,
    upper_edge / 24e8 AS bin_to,
    (
        SELECT count(*) FROM times t
        WHERE t.experiment_group = bins.experiment_group
          AND 40 * micros >= lower_edge AND (40 * micros < upper_edge OR bin_no = 40)
    ) AS tickets
FROM bins
