-- One row per distinct payload with an id and per message without, whichever copy is kept.
SELECT purchase_id, "timestamp", user_id, quantity, amount::DOUBLE AS total_amount
FROM ${topic_messages}
QUALIFY purchase_id IS NULL OR row_number() OVER (PARTITION BY payload) = 1
