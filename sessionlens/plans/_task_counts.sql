-- include: _parsed_actions
,
-- include: _counts_of_parsed_actions
