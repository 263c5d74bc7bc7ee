"""DuckDB SQL equivalents of the ``networks`` plans with default parameters."""

from cardledger.operators.records_sql import RESOLVED_LABELS

_LINK_CTES = """
holdings AS (SELECT DISTINCT client_id, card_id FROM stored_txns WHERE client_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.client_id, b.client_id AS other
    FROM holdings a JOIN holdings b USING (card_id)
)
"""

CLIENT_GROUPS = f"""
WITH RECURSIVE {_LINK_CTES}, reach(client_id, origin) AS (
    SELECT client_id, client_id FROM holdings
    UNION
    SELECT other, origin FROM reach JOIN links USING (client_id) WHERE origin < other
), members AS (
    SELECT client_id, min(origin) AS group_id FROM reach GROUP BY client_id
), sizes AS (
    SELECT group_id, count(DISTINCT client_id) AS group_size, count(DISTINCT card_id) AS group_cards
    FROM members JOIN holdings USING (client_id) GROUP BY group_id
)
SELECT client_id, group_id, group_size, group_cards FROM members JOIN sizes USING (group_id)
"""

FRAUD_DISTANCES = f"""
WITH RECURSIVE {_LINK_CTES}, reached(client_id, hops, nearest_source) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, 0, client_id
    FROM stored_txns JOIN ({RESOLVED_LABELS}) USING (id) WHERE is_fraud AND client_id IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links USING (client_id)
    WHERE other NOT IN (SELECT client_id FROM recurring.reached) GROUP BY other
)
SELECT * FROM reached
"""

SIMILAR_MERCHANTS = """
WITH visits AS (
    SELECT client_id, merchant_id, count(*) OVER (PARTITION BY merchant_id) AS clients
    FROM stored_txns WHERE client_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY client_id, merchant_id
)
SELECT a.merchant_id,
    (row_number() OVER (PARTITION BY a.merchant_id ORDER BY count(*) DESC, b.merchant_id))::INT
        AS neighbour_rank,
    b.merchant_id AS other_merchant_id, count(*) AS shared_clients,
    count(*) / (a.clients + b.clients - count(*)) AS overlap
FROM visits a JOIN visits b ON a.client_id = b.client_id AND a.merchant_id <> b.merchant_id
GROUP BY a.merchant_id, b.merchant_id, a.clients, b.clients QUALIFY neighbour_rank <= 5
"""
