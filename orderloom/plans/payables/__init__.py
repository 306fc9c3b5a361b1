"""Accounts payable: order-to-invoice matching, pending payment follow-up and audit tests."""
