"""Risk scoring of stored payments: window measures, alerts, evidence and rule tuning."""
