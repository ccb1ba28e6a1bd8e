SELECT * FROM tweets WHERE user_name = 'slotwatch_qx'
