SELECT event_date, count(*) AS alerts,
    count(*) FILTER (late_activity) AS by_late_activity, count(*) FILTER (late_version) AS by_late_version,
    count(*) FILTER (late_activity OR late_version) AS at_risk
FROM (
    SELECT m.event_time::DATE AS event_date,
        a.arrived_at > m.event_time + INTERVAL 1 MINUTE AS late_activity,
        v.arrived_at > m.updated_at + INTERVAL 1 MINUTE AS late_version
    FROM version_matches m JOIN activities a ON a.seq = m.seq JOIN vehicle_changes v ON v.seq = m.version_seq
    WHERE m.is_tracked)
GROUP BY 1
