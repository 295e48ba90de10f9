-- uses: checked_messages
SELECT seq AS message_seq, reject_reason FROM checked_messages
