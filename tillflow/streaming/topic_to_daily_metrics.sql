WITH purchases AS ${topic_messages}
SELECT * FROM ${day_documents}
