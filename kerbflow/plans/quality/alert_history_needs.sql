SELECT history_days, count(*) AS alerts,
    (sum(count(*)) OVER (ORDER BY history_days DESC) - count(*))::BIGINT AS at_risk
FROM (
    SELECT CASE WHEN a.arrived_at <= v.arrived_at THEN epoch_us(v.arrived_at) - epoch_us(m.event_time)
            ELSE epoch_us(a.arrived_at) - epoch_us(m.updated_at + INTERVAL 30 DAY) END AS age,
        (greatest(age, 0) + 86399999999) // 86400000000 AS history_days
    FROM version_matches m JOIN activities a ON a.seq = m.seq JOIN vehicle_changes v ON v.seq = m.version_seq
    WHERE m.is_tracked)
GROUP BY 1
