"""skymood: opinion in short social posts, measured with Spark at scale.

Cleans and tokenises tweets with native Spark expressions, trains and
stores a multinomial Naive Bayes polarity model, scores tables and streams,
compares predictions with human labels per hour and day, and keeps those
summaries current as new posts and submissions arrive.
"""
