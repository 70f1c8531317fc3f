"""Message envelopes, their record payloads and message archives."""
