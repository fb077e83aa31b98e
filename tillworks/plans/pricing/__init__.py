"""Purchase price prediction from customer demographics and payment method."""
