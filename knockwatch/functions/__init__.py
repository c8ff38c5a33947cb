"""Column expressions for timestamps, text, JSON, base64 and sshd log parsing."""
