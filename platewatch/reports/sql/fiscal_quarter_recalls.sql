-- uses: calendar_recalls
SELECT Source, FiscalYear, FiscalQuarter, count(*) AS RecallCount, count(DISTINCT EventID) AS Events,
    sum(count(*)) OVER (PARTITION BY Source, FiscalYear ORDER BY FiscalQuarter)::BIGINT AS FiscalYTD
FROM calendar_recalls WHERE Source IN ('FDA', 'FSIS') GROUP BY Source, FiscalYear, FiscalQuarter
