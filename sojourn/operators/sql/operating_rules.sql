SELECT * FROM ${known_rules} WHERE rule_set = 'operating'
