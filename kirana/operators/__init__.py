"""DataFrame operators: sales reports, row rules, audits and table builders."""
