SELECT "key", "value" FROM topic_records WHERE topic = 'app.activity'
