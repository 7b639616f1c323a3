-- include: actions_ingest
