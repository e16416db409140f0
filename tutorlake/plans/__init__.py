"""Layer plans: Bronze landing and rules, Silver cleansing, taxonomy and
evidence, Gold dimensions and facts, marts, features, model and reports."""
