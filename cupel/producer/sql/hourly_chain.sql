-- The accepted rows of a table `offered` (chain, micros, place): each chain's first, then the first an hour on.
WITH RECURSIVE accepted AS (
    SELECT chain, min(micros) AS micros, min(place) AS place FROM offered GROUP BY chain
    UNION ALL
    SELECT later.chain, min(later.micros), min(later.place)
    FROM accepted JOIN offered AS later ON later.chain = accepted.chain AND later.micros >= accepted.micros + 3600000000
    GROUP BY later.chain
)
SELECT * FROM offered SEMI JOIN accepted USING (place)
