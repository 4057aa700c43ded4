SELECT topic, partition_no, msg_offset, transaction_ts FROM {{message_times}}
