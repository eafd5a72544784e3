"""ML alternatives to the rule-based scores, validators, witnesses and suggestions."""
