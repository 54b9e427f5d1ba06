phoneservice, multiplelines, internetservice, onlinesecurity, onlinebackup, deviceprotection,
techsupport, streamingtv, streamingmovies
