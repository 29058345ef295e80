"""Detect and redact personally identifiable information (PII) using weak supervision.

Fixed patterns match email addresses, IP addresses, card numbers and international phone numbers. Broader patterns
generate candidate spans (``spans``), which regex, gazetteer and context labelers vote on (``labelers``).
Expectation-maximisation estimates each labeler's reliability from their agreement, and the resulting soft labels
train the final span classifier (``model``). No manually labelled data is required.
"""
