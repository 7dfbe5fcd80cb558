SELECT * EXCLUDE (topic_partition, topic_offset, received_at, payload) FROM $parsed_messages
