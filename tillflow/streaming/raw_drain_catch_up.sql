SELECT * FROM ${undrained_messages}
