-- The worst risk class in a group.
arg_min(risk_range, list_position(['HIGH', 'MEDIUM', 'LOW'], risk_range))
