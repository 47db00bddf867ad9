"""Models of demand, fuel and plant behaviour. Fitted parameters are plain tables that can be persisted."""
