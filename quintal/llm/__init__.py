"""Text preprocessing operators for LLM training. The rest of Quintal does not depend on them."""
